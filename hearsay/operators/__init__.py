"""Core DataFrame transformations for filtering, scoring, previewing and reporting on posts."""
