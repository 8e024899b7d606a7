"""I/O for tables, text files, workbooks, web pages and restartable outputs."""
