"""Column expressions shared by the operators."""

from rowtide.functions.values import checked_int, checked_long

__all__ = ["checked_int", "checked_long"
           ]
