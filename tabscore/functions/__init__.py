"""Column builders: pure expressions that Catalyst compiles into the surrounding projection."""

from tabscore.functions import columns, hashing

__all__ = ["columns", "hashing"]
