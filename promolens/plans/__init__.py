"""Jobs that compute a bundle of reports and publish them together."""
