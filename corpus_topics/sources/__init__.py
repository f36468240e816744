"""Sources for document folders, word list files and archive tables."""
