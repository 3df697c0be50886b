"""Writers: the append-only raw log store and the warehouse tables."""
