"""Crime-media lakehouse: raw landing, trusted tables, refined star, answers."""
