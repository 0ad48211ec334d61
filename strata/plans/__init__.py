"""The warehouse's table builds, checks, reports and loads."""
