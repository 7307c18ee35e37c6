-- uses: best_notes
SELECT best_notes.*, left(text, 100) AS preview
FROM best_notes JOIN current_notes USING (note_id)
WHERE score > 0.4
