SELECT archive_dir, file_name, constituent_columns, jet_columns,
    (list_position(constituent_columns, 'j1_pt') - 1)::INT AS pt_index,
    CASE
        WHEN standard THEN 'standard'
        WHEN list_sort(constituent_columns) = list_sort(feature_list)
            AND list_sort(jet_columns) = list_sort(observable_list) THEN 'reordered'
        ELSE 'foreign'
    END AS layout
FROM listed_files, names
