"""Column expressions: text, dates, contacts, vectors, JSON, HTML and text encoders."""
