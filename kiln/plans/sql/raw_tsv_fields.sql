-- Address and ProductDescription lines split on every tab; empty fields are NULL.
SELECT dataset, file, line_no,
       list_transform(string_split(line, chr(9)), lambda f: NULLIF(f, '')) AS fields,
       CAST(len(string_split(line, chr(9))) AS INTEGER) AS field_count
FROM flat_lines WHERE dataset LIKE 'bundle-%' AND file IN ('Address.csv', 'ProductDescription.csv')
