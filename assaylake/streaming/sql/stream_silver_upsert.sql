SELECT * EXCLUDE (merge_action) FROM ${silver_upsert}
