SELECT archive_dir, source_file, source_row, row_id FROM judged_jets
