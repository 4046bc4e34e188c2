"""Readers and writers for table directories, landing directories, text files, the warehouse and databases."""
