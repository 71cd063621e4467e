FROM {convert_lines_to_eur}
