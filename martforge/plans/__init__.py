"""Job plans: bronze, silver and gold layers, the order form's registration
jobs, reports, and the full refresh."""
