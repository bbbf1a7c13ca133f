"""Quote data sources: typed tables, CSV drop folders, archives and the price service."""
