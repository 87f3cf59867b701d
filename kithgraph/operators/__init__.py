"""DataFrame transformations for the main job's steps, its variants and reports."""
