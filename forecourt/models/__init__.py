"""The star schema: cleaned staging views, six dimensions and the sales fact table."""
