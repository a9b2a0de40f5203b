"""Reports on revenue, tips, travel times, traffic and for-hire bases."""
