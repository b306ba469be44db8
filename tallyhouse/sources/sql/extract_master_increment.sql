-- uses: source_master, stored_master
SELECT *
FROM source_master AS offered
WHERE source_id > ALL (SELECT source_id FROM stored_master WHERE table_name = offered.table_name)
