"""Operators for preparing language-model training text: documents in, decisions and formatted text out.

Nothing outside this subpackage depends on it.
"""
