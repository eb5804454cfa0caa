"""Transform raw bronze data into the star schema and the weekly summary."""
