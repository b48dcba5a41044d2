-- The early records, with their cells put in the usual order by their own header.
-- uses: early_fields, usual_layout
SELECT line_id, file_name, delivery_date, is_newest, usual,
       list_transform(usual, lambda name: cells[list_position(names, name)]) AS c
FROM early_fields, usual_layout
WHERE NOT is_header AND line_text <> '' AND len(cells) <= len(names)
