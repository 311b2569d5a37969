"""Transform raw payloads and listings into typed rows: samples, hours, timelines and answers."""
