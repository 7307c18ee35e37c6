"""Home-care warehouse jobs: load intake chats and API calls into staging, history and marts."""
