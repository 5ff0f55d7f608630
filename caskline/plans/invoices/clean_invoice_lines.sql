SELECT * EXCLUDE (has_part_code, is_credit) FROM typed_lines
