SELECT update_id, note FROM ops_updates
