"""Business logic as DataFrame transformations, and the relational building blocks they use.

Operators do not read input files or publish output. Those that take ``lines`` expect the typed invoice
lines returned by ``cleaning.parse_invoice_lines``.
"""
