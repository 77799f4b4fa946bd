"""Source ingestion: connections, primary key discovery, file extracts and staging."""
