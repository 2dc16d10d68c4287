"""Reconciliation of payments in the order feed against receipts."""
