"""Product reports: pricing, name clustering and co-purchase analysis."""
