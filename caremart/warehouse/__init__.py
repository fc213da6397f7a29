"""Persisted warehouse tables and the jobs that load, audit and repair them."""
