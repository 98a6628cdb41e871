"""Domain presets: named columns and defaults for the generic operators."""
