"""DataFrame -> DataFrame operators over stored rows, pages and the jobs table."""
