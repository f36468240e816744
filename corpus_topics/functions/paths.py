"""Column expressions for parsing file paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# File extensions for each document format.
FILE_FORMATS = {
    "text": ("txt",),
    "office": ("doc", "docx", "xls", "xlsx", "ppt", "pptx"),
    "pdf": ("pdf",),
}


def file_extension(path: Column) -> Column:
    """Return the suffix after the last dot if it is all ASCII letters, digits or '_', else ''."""
    return F.regexp_extract(path, r"\.(\w+)\z", 1)


def file_format(extension: Column) -> Column:
    """Map an extension to its document format, or 'other'. Matching is case-sensitive."""
    format_cases = [
        F.when(extension.isin(*extensions), name)
        for name, extensions in FILE_FORMATS.items()
    ]
    return F.coalesce(*format_cases, F.lit("other"))


def is_hidden(path: Column) -> Column:
    """Return whether the file's base name starts with '.' or '_'."""
    basename = F.substring_index(path, "/", -1)
    return basename.startswith(".") | basename.startswith("_")


def strip_file_scheme(path: Column) -> Column:
    """Remove a single leading 'file:' prefix. Other schemes are left unchanged."""
    return F.regexp_replace(path, r"\Afile:", "")
