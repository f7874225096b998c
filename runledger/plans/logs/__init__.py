"""Reading and inspecting run logs."""
