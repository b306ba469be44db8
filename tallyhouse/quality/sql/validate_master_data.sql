-- uses: judged_master
SELECT table_name, source_id, outcome FROM judged_master
