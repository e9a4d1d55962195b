SELECT archive_dir, file_name, source_row, label, class_name, one_hot
FROM judged_jets LEFT JOIN classes USING (label)
