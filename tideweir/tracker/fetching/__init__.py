"""Jobs for request planning, reading recorded responses, and listing filters, cursors and sort order."""
