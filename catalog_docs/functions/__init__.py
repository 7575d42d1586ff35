"""Column expressions shared by the operators: text rendering, engine dispatch, days."""

from catalog_docs.functions.engine import HIVE, MYSQL, by_engine, sized_space
from catalog_docs.functions.text import NULL_TEXT, as_text, text_of

__all__ = ["HIVE", "MYSQL", "NULL_TEXT", "as_text", "by_engine", "sized_space", "text_of"]
