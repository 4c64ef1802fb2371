"""Model-based document filters for language and quality."""
