-- Feed lines with typed members; a member that is no real date or whole number becomes null.
WITH typed AS (
    SELECT line_id, received_at, line,
           record IS NOT NULL AS is_object,
           record.output,
           record.video_id,
           record.platform,
           try_to_date(regexp_substr(record.pday, r'^(?!0000)[0-9]{8}\z'), 'yyyyMMdd') AS pday,
           bigint(regexp_substr(record.plays, r'^-?[0-9]{1,15}\z')) AS plays,
           bigint(regexp_substr(record.seconds, r'^-?[0-9]{1,15}\z')) AS seconds,
           bigint(regexp_substr(record.ads.shown, r'^-?[0-9]{1,15}\z')) AS ads_shown
    FROM feed
)
SELECT *,
       (output = 'plays' AND video_id IS NOT NULL AND pday IS NOT NULL
        AND plays >= 0 AND seconds >= 0) IS TRUE AS is_play
FROM typed
