"""Write web pages to WARC archives (ISO 28500) and read archives in parallel splits."""
