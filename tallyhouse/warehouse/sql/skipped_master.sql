-- uses: source_master, stored_master
SELECT *
FROM source_master AS offered ANTI JOIN stored_master USING (table_name, source_id)
WHERE source_id <= (SELECT max(source_id) FROM stored_master WHERE table_name = offered.table_name)
