"""Retail accounts and invoices: record matching and top customers."""
