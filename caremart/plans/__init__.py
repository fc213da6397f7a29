"""Warehouse business logic as DataFrame plans. Nothing here accesses warehouse storage or the system clock."""
