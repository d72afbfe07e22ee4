"""End-to-end jobs: each reads its inputs from paths it is given, writes its
outputs where it is told, and returns the written result as a DataFrame."""
