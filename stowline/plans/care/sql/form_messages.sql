-- uses: dialog_messages
-- The messages of each form (`run`), with the ids at which its four fields were accepted. Every
-- dialog appears twice: with `timed` set, half an hour of silence also ends a run.
WITH spaced AS (
    SELECT
        *, unnest([false, true]) AS timed,
        sent_at - lag(sent_at) OVER chat > INTERVAL 30 MINUTE AS after_silence,
        lead(sent_at) OVER chat AS next_sent_at
    FROM dialog_messages
    WINDOW chat AS (PARTITION BY chat_id ORDER BY message_id)
), runs AS (
    SELECT *, max(message_id) FILTER (is_opening OR timed AND after_silence)
        OVER (PARTITION BY timed, chat_id ORDER BY message_id) AS run
    FROM spaced
), named AS (
    SELECT *, min(message_id) FILTER (is_answer) OVER (PARTITION BY timed, run) AS name_at
    FROM runs
    WHERE run IN (SELECT message_id FROM dialog_messages WHERE is_opening)
), phoned AS (
    SELECT *, min(message_id) FILTER (phone IS NOT NULL AND message_id > name_at)
        OVER (PARTITION BY timed, run) AS phone_at
    FROM named
), located AS (
    SELECT *, min(message_id) FILTER (region_id IS NOT NULL AND message_id > phone_at)
        OVER (PARTITION BY timed, run) AS region_at
    FROM phoned
)
SELECT *, min(message_id) FILTER (is_answer AND message_id > region_at)
    OVER (PARTITION BY timed, run) AS service_at
FROM located
