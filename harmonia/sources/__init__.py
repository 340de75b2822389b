"""Readers for landed files, stored tables, workbooks, binary files and the control table."""
