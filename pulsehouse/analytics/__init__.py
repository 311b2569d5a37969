"""Reports over payloads and listings, implemented as DataFrame transformations."""
