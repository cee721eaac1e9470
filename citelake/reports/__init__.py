"""Reports on the stored citations: authors, journals, subjects and links."""
