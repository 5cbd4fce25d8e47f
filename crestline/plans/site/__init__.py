"""Jobs that analyze page traffic and visitors in the site's access log."""
