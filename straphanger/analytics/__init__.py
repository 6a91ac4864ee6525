"""Reports over stored trips and raw extracts: crowding, flows, trends and reliability."""
