"""Marketing dashboard analytics: campaign performance, reach and cost."""
