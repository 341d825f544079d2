"""The warehouse's data model as lazy DataFrame plans: no function here reads or writes storage."""
