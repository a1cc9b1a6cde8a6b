"""Reading raw extracts, landing bronze tables and delimited import/export."""
