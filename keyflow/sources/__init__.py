"""Sources: tables, text files and streams of lines, message logs."""
