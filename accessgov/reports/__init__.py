"""Static HTML reports that can be viewed without a server."""
