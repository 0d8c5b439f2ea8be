"""Jobs, reports and predictions based on video crawl records."""
