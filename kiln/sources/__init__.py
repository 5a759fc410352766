"""Source entities, readers with declared schemas, and the table store."""
