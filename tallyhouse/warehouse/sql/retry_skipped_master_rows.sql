-- uses: skipped_master as extract_master_increment, validate_master_data
SELECT * FROM validate_master_data
