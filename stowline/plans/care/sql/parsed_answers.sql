-- uses: dialog_messages
SELECT message_id, phone, region_id FROM dialog_messages WHERE answer IS NOT NULL
