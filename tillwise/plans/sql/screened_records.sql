-- Data records with the first fault that doesn't depend on other tables' deliveries.
-- uses: typed_records validate_contacts validate_primary_keys
SELECT record_id, file_name, target_table, ids, CASE
    WHEN NOT well_formed THEN 'malformed'
    WHEN record_id IN (SELECT record_id FROM validate_contacts) THEN 'bad_contact'
    WHEN record_id IN (SELECT record_id FROM validate_primary_keys) THEN 'duplicate_key'
END AS fault
FROM typed_records
