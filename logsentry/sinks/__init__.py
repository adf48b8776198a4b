"""Writers: hourly archives, counter stores, SQL tables, search documents and topics."""
