-- Lines that are not JSON objects, and plays lines that are not valid play records.
SELECT line_id, received_at, line, if(is_object, 'not_a_play_record', 'not_object') AS reason
FROM typed_lines
WHERE NOT is_object OR (output = 'plays' AND NOT is_play)
