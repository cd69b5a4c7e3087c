"""Write, search, merge and reconcile audit archives."""
