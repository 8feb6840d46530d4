WITH parsed AS (
    SELECT *, CASE WHEN json_valid(exit_payload) THEN exit_payload END AS payload,
           [CASE WHEN json_type(payload, member) = 'VARCHAR' THEN json_extract_string(payload, member) END
            FOR member IN ['notebook_name', 'status', 'start_time', 'end_time', 'error_message']] AS members
    FROM (SELECT DISTINCT * FROM notebook_exits)
)
SELECT exit_id, members[1] AS payload_notebook, members[2] AS payload_status, members[3] AS start_text,
       members[4] AS end_text, members[5] AS payload_error,
       CASE WHEN coalesce(exit_payload, '') = '' THEN 'missing'
            WHEN json_type(payload) IS DISTINCT FROM 'OBJECT' THEN 'broken'
            WHEN len([m FOR m IN members[:4] IF m <> '']) < 4 THEN 'incomplete'
            WHEN payload_status NOT IN ('SUCCESS', 'FAILED') THEN 'bad_status'
            WHEN payload_notebook = notebook_name AND payload_status = status THEN 'ok'
            ELSE 'disagrees' END AS verdict
FROM parsed
