"""Jobs that clean the manually maintained budget workbook."""
