"""Jobs that repair the warehouse or keep tables derived from it up to date."""
